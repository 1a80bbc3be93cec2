SELECT * FROM dim_companies
