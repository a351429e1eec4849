"""logpulse.functions"""
