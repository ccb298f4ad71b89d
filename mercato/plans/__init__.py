"""Query plans over the cleaned and final tables, with reference SQL."""
