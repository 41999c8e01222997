"""Jobs that exchange data with a warehouse and log scheduled runs."""
