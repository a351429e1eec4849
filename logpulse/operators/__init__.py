"""logpulse.operators"""
