"""Readers and writers for the player, activity, experiment, scoring and registry tables."""
