"""Jobs that clean the sources into keyed staging tables and derive exposure and supply controls from them."""
