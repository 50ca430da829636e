"""ledgerlake: retail sales analytics on Spark.

Lands order, customer and product feeds with lineage and a dead-letter
table, cleans and deduplicates them, keeps a star schema with a
history-keeping customer dimension and answers sales, customer and product
questions in exact decimal arithmetic.
"""
