"""Banking: customer onboarding risk and merchant settlements."""
