"""Kerbline: a Spark data warehouse for a feed of mutable road incident records."""
