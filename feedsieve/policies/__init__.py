"""Jobs for vehicle insurance feeds, built on the rest of the library.

Every job takes a SparkSession and the directory containing the feed tables, and returns a
DataFrame. Jobs that write files also take ``output_dir``, which defaults to shared scratch space.
"""
