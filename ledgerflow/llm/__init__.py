"""Jobs on text corpora: archives, language, duplicates, leaks, mixing and sharding."""
