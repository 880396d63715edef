"""End-to-end jobs composed from the operators: catalog build and refresh,
recommendation, search, prompts and API/form responses."""
