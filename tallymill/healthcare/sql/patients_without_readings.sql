SELECT patient_id, care_team FROM patients ANTI JOIN vital_readings USING (patient_id)
