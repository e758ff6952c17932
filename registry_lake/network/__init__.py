"""Company and partner relationships: ownership, shared partners, fuzzy name matching and partner entity resolution."""
