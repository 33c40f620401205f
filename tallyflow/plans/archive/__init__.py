"""Jobs that archive messages as line-delimited text and read them back."""
