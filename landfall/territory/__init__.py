"""Domain logic for the territorial resources: states, municipalities and districts."""
