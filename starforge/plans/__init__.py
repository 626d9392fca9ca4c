"""Plans: the star model, the taxi declaration, reports, checks and loads."""
