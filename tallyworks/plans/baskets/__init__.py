"""Market basket analysis jobs. A basket groups purchased items by customer, date and time."""
