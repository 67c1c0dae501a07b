"""Jobs that prepare text corpora for model training: cleaning, mixing, tokenizing."""
