"""Jobs over ordered lists of words and numbers, and over integer key-value pairs."""
