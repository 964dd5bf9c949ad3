SELECT fk_cda, fk_devedor FROM bridge
