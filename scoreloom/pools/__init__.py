"""The monthly scoring population, with months on book (`mob`) and recent overdue days (`model_od`)."""
