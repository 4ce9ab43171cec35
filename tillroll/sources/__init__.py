"""Readers for the invoice feeds and the landing folder of export files."""
