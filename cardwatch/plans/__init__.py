"""Plans: how the operators are wired into the warehouse's derived tables and daily loads."""
