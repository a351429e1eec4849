"""logpulse.sources"""
