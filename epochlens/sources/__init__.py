"""Sources: the folder listing, recording text, the word list and the live feed."""
