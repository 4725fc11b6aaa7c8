"""Rules, audits and reports for the layoff and retail datasets, implemented as DataFrame transformations."""
