"""Reports on data quality, rules, attention, keywords and prices."""
