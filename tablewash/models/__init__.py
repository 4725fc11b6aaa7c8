"""Models that explain missing values in the layoff data and differences in retail spend."""
