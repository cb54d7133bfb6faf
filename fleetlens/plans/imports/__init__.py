"""Jobs that import device lists into the site and its collections."""
