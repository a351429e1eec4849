"""logpulse.streaming"""
