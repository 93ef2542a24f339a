"""Analyses of the cleaned star schema. Invalid and cancelled sales are included unless stated otherwise."""
