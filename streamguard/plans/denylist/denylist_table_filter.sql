SELECT user_id, name, ts FROM accesses ANTI JOIN listed USING (name)
