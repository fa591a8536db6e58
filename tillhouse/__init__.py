"""Tillhouse: a retail data warehouse on Spark, from CSV ingestion to KPIs and customer models."""
