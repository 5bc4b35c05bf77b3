"""Models trained on the posts and their feature series."""
