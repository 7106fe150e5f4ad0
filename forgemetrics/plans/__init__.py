"""Jobs that read stored tables from a folder and run the operators on them."""
