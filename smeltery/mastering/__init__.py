"""Master data management: match the accounts of each customer and merge them into a golden record."""
