"""Query patterns shared across operators, each designed to handle key skew."""
