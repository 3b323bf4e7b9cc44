"""Preparation of text corpora for language-model training: tokenising, formatting, filtering,
near-duplicate removal, sharding and packing, each as Spark jobs over DataFrames."""
