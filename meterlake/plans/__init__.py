"""Jobs that load monthly data into Bronze, Silver, Gold, the catalog and the warehouse."""
