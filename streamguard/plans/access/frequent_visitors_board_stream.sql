SELECT user_id, name, window_start, accesses FROM breaches ANTI JOIN listed USING (name)
