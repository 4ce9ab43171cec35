"""Composed jobs: the warehouse build and refresh, the dashboard and report
requests, and the named jobs that run each analysis from an input folder."""
