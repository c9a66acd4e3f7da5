"""Training-data operators: cleaning, de-duplication, scoring, tokenising and
sharding of text corpora held in Spark tables."""
