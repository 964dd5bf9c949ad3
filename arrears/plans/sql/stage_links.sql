SELECT numCDA, idPessoa FROM debtor_link_feed
