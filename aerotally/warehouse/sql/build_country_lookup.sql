SELECT DISTINCT stopover_en AS country_name, stopover_code AS iso_country
FROM passenger_stopovers WHERE place_level = 'country'
