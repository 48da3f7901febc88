SELECT * FROM pings QUALIFY row_number() OVER (PARTITION BY id) = 1
