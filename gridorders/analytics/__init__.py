"""Analytics on orders, equipment, locations and descriptions, using the reports' business rules."""
