"""Logical plans shared across jobs, defining results, appearances, goals and player profiles."""
