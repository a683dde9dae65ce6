"""End-to-end jobs.  Each public job takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder holding the parquet tables video_ratings,
holdout_ratings, curated_pairs and rating_lines.  Jobs that must leave
files behind (the training table, sorted CSV predictions, reports) write
them under a fresh run folder inside ``spark.checkpoint.dir``, or under an
``output_dir`` the caller passes.
"""
