"""Training corpus preparation: filtering, scanning, deduplication, archive handling and mixing."""
