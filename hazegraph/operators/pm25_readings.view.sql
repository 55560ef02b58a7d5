SELECT * FROM readings WHERE unit = 'ug/m3' AND parameter = 'pm25'
