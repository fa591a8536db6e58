"""KPIs and reports on sales, customers, activity and baskets."""
