"""Readers for invoice lines, the live feed and uploaded workbooks."""
