"""Jobs that impute missing facility MW and store the estimates as versioned runs."""
