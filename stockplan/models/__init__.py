"""Models of sales and demand, fitted with aggregates and MLlib."""
