SELECT *, MA_7d > MA_30d * 1.3::DOUBLE AS OOS_Risk FROM inventory
