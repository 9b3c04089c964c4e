SELECT * FROM dim_logistics
