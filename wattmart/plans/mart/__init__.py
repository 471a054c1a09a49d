"""Jobs that maintain and validate the star schema and the area-by-month analysis panel."""
