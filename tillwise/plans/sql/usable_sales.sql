SELECT * FROM usable
