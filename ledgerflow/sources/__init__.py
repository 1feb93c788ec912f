"""Reading the landing table, the feed-file register and CSV feed files; table writes."""
