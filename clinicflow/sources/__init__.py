"""Landing data: raw files or landing tables, turned into validated documents."""
