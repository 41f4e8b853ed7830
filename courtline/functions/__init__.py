"""Column expressions for feed parsing, exact ratios, player form, home/away sides and name normalization."""
