"""Workforce: employee ratings, departments and payroll, film crews and cricket players."""
