SELECT * FROM readings WHERE unit = 'ug/m3' AND city IS NOT NULL
