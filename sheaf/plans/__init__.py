"""The agricultural star schema: staging, dimensions, fact, refresh and analyses.

``sheaf.plans.jobs`` runs them over a folder of raw inputs.
"""
