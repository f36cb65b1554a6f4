"""Whole jobs. Each public function takes (spark, data_dir) and returns the job's result DataFrame;
jobs that write take their output folders as further arguments."""
