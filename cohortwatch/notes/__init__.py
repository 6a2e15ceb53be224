"""Text features from counsellors' notes."""
