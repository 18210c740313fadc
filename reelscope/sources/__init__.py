"""Sources: the object-store listing (or a listing table) and the scraped video metadata."""
