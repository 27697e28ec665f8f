"""DataFrame operators: reports, tagging, identity resolution, profiles,
areas and points of interest, word counts and graph components."""
